"""Models trained on earlier dates and evaluated on later ones."""
