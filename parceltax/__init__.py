"""Property-tax analytics on Spark.

The package turns a city's raw assessment roll, land-use lot file, abatement
detail and assembly-district boundaries into one estimated tax bill and
effective tax rate per property, and derives the reports, rankings, map layers,
searches and data-quality checks built on that table.

Layout:

* ``sources``   -- explicit schemas, snapshot extracts, CSV load, publishing.
* ``functions`` -- column expressions (ids, classes, formats, geometry tests).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs over map requests.
"""

from parceltax.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
