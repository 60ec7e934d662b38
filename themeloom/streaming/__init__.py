"""Structured Streaming jobs.

Each job processes any new input files and then returns its current output table. Rerunning it with
the same `out_dir` resumes from the checkpoint. Pass a `Pace` with an interval to keep the
job running instead.
"""
