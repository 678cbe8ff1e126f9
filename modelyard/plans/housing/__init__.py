"""Home listings: profiling, data cleaning, price models and asking price evaluation."""
