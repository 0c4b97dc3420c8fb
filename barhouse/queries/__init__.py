"""Every job and report, exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a read-only input directory, described in :class:`barhouse.sources.inputs.Inputs`.
Jobs that write tables run as dry runs: they write to a scratch warehouse and return the result
read back from it. All other parameters have defaults.
"""
