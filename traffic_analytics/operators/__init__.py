"""DataFrame -> DataFrame operators over the visit log and the request log."""
