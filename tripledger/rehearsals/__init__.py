"""Scenarios that run jobs against a snapshot in a temporary lake and read back their output.

Each scenario takes `(spark, snapshot)`, loads the snapshot rows unchanged as the job's input, and
runs the production job with no other side effects. Some test recovery by injecting a failure
partway through the job and rerunning it.
"""
