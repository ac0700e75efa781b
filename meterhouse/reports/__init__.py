"""The five standard reports, their views, and other outputs built on the star schema."""
