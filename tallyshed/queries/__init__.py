"""Predefined queries: functions that take (spark, data_dir) and return a DataFrame.

`data_dir` contains the tables defined in `tallyshed.sources.tables`. A query that writes tables or
reports publishes them to a new store in the session's shared directory; to choose the output path,
call the underlying job or plan. Each module has a `<module>_sql` with equivalent DuckDB SQL.
"""
