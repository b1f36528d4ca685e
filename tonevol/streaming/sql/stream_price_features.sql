-- uses: price_features
SELECT ticker, date, close, returns, volatility_21d, parkinson_vol FROM price_features
