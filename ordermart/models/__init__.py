"""Statistical models of demand, returns and customers."""
