"""Models trained on sales and inventory history, and the planning logic built on them."""
