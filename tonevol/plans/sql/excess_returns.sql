-- uses: clean_panel
SELECT
    stock.ticker,
    date,
    stock.returns,
    market.returns AS market_return,
    market.treasury_yield / 100 / 252 AS rf_daily,
    market_return - rf_daily AS excess_market,
    stock.returns - rf_daily AS excess_return
FROM clean_panel AS stock JOIN clean_panel AS market USING (date)
WHERE stock.ticker <> 'SPY' AND market.ticker = 'SPY' AND excess_market + excess_return IS NOT NULL
