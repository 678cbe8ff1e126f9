"""Price alignment and lagged cointegration search for baskets of three futures."""
