"""shoplake: a Spark lakehouse for shop-app CSV backups.

Backups (ZIP archives of per-entity CSV files, one folder per shop and date)
are landed byte for byte in bronze, loaded to partitioned Parquet in silver
with each file read under its own header, turned into gold catalog tables with
tenant-qualified keys, and published.  Reports over silver answer the shops'
sales, credit, stock and data-quality questions.
"""
