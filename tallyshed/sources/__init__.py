"""Readers for stored tables and for delivered files in six formats."""

from pyspark import cloudpickle

from tallyshed.sources import binary, file_tasks

# Serialize these modules by value with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(binary)
cloudpickle.register_pickle_by_value(file_tasks)
