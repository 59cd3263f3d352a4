"""Models trained on traffic data and incident history."""
