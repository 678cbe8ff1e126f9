"""Gas hubs and supply contracts: price series, forecasts, valuations and offtake limits."""
