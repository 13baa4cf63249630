"""Jobs that train a model, save it to the warehouse and use it to score rows."""
