-- uses: clean_panel
SELECT ticker, date, volatility_21d, parkinson_vol
FROM clean_panel
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY volatility_21d DESC, date) = 1
