"""Data quality audits of what the permissive readers and the area join accept, drop or duplicate."""
