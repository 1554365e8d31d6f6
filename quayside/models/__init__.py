"""Models trained on earlier loads and applied to the latest load."""
