"""The Bronze, Silver and Gold warehouse layers and the jobs that load them."""
