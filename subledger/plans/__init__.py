"""Jobs: each binds operators to the tables stored under one folder and
returns the result DataFrame. Jobs whose result is a new table version also
write it, under the shared folder named by ``spark.checkpoint.dir``."""
