"""Reading report inputs and publishing result tables."""
