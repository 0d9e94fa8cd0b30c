"""Analytics built on the marts, covering teams, careers, contracts, the market and player identity."""
