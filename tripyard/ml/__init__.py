"""Linear regression for trip tips: features, training, tuning, explanation and batch scoring."""
