"""Structured Streaming jobs. Each processes all available data, stops, and returns its result table.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint. No job sets a watermark: layers can
arrive weeks late and must still be included, and state is bounded by the spatial extent and the date range.
"""
