"""Jobs: compositions of the operators over tables stored under a root folder.

``marts`` builds each mart or report lazily from the raw tables; ``warehouse`` writes the
staged view and mart tables in dependency order; ``lake_load`` and ``detections_load`` fill
the raw tables from files.
"""
