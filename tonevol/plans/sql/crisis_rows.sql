-- The clean panel's rows, once for each period that they fall in.
-- uses: clean_panel
SELECT clean_panel.*, coalesce(period_name, 'outside') AS period_name
FROM clean_panel LEFT JOIN crisis_periods ON date BETWEEN start_date AND end_date
