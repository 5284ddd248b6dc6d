"""Jobs: each function takes a SparkSession and a data folder, reads the tables it needs,
and returns its result as a DataFrame.  Jobs that persist results write them under the
session's shared folder (see :mod:`anomalab.session`)."""
