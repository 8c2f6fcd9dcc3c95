"""Named jobs: each reads the stored tables of a data folder and returns the
job's result as a DataFrame, writing the job's tables where it has any."""
