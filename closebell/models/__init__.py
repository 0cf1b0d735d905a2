"""Models trained on bars and deliveries."""
