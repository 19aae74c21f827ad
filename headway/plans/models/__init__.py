"""Jobs that train models on score data and apply them."""
