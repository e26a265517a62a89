"""cinelytics: movie-ratings analytics and recommendations as Spark jobs.

The library is a set of plain functions over DataFrames and Columns:

* ``functions``  - column expressions (white-space stripping, genres, categories, seeded hashes)
* ``sources``    - readers and writers: raw rating files, the title catalog, CSV/JSON/Parquet
                   round trips and a small collection store on top of Parquet folders
* ``operators``  - DataFrame -> DataFrame steps: cleansing, capping, statistics, documents,
                   numbering, sampling, approximate summaries, upserts and ALS recommendation
* ``plans``      - end-to-end jobs that read the ratings tables and chain the operators
* ``streaming``  - Structured Streaming versions of the ingest and running statistics

The caller owns the SparkSession.
"""

__version__ = "0.1.0"
