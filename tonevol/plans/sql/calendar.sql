SELECT unnest(generate_series(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS date
