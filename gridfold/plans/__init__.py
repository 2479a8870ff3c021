"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under the cluster's shared
checkpoint directory. To resume an interrupted job, pass the same ``out_dir`` again.
"""
