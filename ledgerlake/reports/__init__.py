"""Business reports on ledgers, growth, app usage and the links between accounts."""
