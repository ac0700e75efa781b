"""Revenue, demand and fleet analytics beyond the standard reports."""
