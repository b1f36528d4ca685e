-- Each sentiment or macro value of the clean panel beside each of its row's two volatilities.
-- uses: clean_values
SELECT ticker, date, a.variable AS driver, b.variable AS target, a.value AS x, b.value AS y
FROM clean_values AS a JOIN clean_values AS b USING (ticker, date)
WHERE b.variable IN ('volatility_21d', 'parkinson_vol')
    AND a.variable NOT IN ('volatility_21d', 'parkinson_vol', 'returns', 'intraday_range', 'treasury_yield')
