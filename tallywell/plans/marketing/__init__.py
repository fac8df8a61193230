"""Marketing analytics: user profiles, advertising spend and cohort unit economics."""
