-- uses: crisis_rows
SELECT ticker, date, period_name, volatility_21d FROM crisis_rows
