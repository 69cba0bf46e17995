"""marketlake: Spark jobs for marketplace item catalogs and price histories.

The package turns captured marketplace data (listing pages, reference
datasets, catalog files, price responses and run records) into a
deduplicated item catalog, a validated price history with raw and curated
layers, and per-run quality reports.  Every job is a DataFrame plan built
from Spark's own expressions, aggregations, joins and windows.

Layout:

* ``functions`` - column expressions (text cleanup, item-name parsing,
  loose JSON values, observation values).
* ``sources``   - readers that turn captured payloads into tables.
* ``operators`` - DataFrame -> DataFrame transformations.
* ``sinks``     - partitioned writers and their read-back helpers.
* ``plans``     - end-to-end jobs over a folder of input tables.
* ``streaming`` - Structured Streaming versions of the ingestion jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
