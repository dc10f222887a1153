"""DataFrame operators shared by the jobs (DataFrame in, DataFrame out)."""
