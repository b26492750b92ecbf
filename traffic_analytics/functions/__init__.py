"""Column expressions shared by the operators; all run inside the JVM
except IPv6 canonicalisation, which is an Arrow-batched pandas UDF."""
