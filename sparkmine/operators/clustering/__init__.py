"""Word and document clustering, and cluster summaries."""
