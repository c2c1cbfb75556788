"""Ready-to-run jobs over a data folder.

Every job takes ``(spark, data_dir, ...)``: it binds the folder's tables with
their declared schemas, applies the operators and returns the result as a
lazy DataFrame. Jobs that also produce tables write them under a fresh folder
below the session's shared checkpoint folder, or under ``out_dir`` if given.
"""
