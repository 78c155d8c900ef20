"""Rating models, and the tools to tune, store and evaluate them."""
