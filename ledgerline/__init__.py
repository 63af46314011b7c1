"""Spark jobs for a contractor's client, estimate and invoice data.

The package loads hand-downloaded exports into stored tables, cleans and
reconciles client names, checks the quality of each monthly file, and builds
contact lists, monthly reports and client rankings -- all as DataFrame plans
that Spark distributes, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  -- column expressions: text cleaning, conversions, email rules
* ``sources``    -- tables, CSV extract files, stored tables, CSV sinks
* ``operators``  -- DataFrame-to-DataFrame building blocks
* ``plans``      -- the jobs a user runs, each over a folder of tables
* ``streaming``  -- continuous ingest of extract files as they land
"""

__version__ = "0.1.0"
