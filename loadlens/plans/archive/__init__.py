"""Jobs that load, merge and validate archived export files.

Each job reads the ``export_archive`` table, or the files under ``archive_dir`` if that is given.
"""
