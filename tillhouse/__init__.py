"""A Bronze, Silver and Gold warehouse for a retail chain's daily sales, stock, product and store files."""
