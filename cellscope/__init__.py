"""cellscope: LTE signalling KPIs and measurement-report coverage on Spark.

Two families of jobs live here:

* KPI jobs count signalling procedure attempts (attach, service request,
  dedicated bearer activation, tracking-area update, paging) and their
  successes per core node (MME) and tracking area code, per local hour.
* Coverage jobs turn raw handset measurement-report lines into grid-square
  coverage tables: serving-cell and neighbour-cell signal per square,
  carrier averages, and resolution of each neighbour (carrier, PCI) to a
  real cell of the site catalogue.

Everything is expressed with DataFrame operations so Catalyst can prune,
push down and plan the work; the sub-packages are

``functions``  column expressions (id suffixes, local hours, exact rounding)
``sources``    readers, parsers and writers for the input and output tables
``operators``  DataFrame -> DataFrame building blocks (KPI counts, grid
               lookup, coverage statistics, neighbour resolution, ...)
``plans``      end-to-end queries and the two batch jobs
``streaming``  Structured Streaming versions of the hourly KPIs and the
               grid summary
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
