"""Audit a cloud landing-zone estate with Spark.

The package checks large log and inventory tables against the rules of a
standard landing zone: how each network is carved into subnets, which
traffic its security rules allow, which addresses may reach its stores,
which locks guard its resource groups, which roles its callers need, and
which resources must exist with which names, settings and links.

Layout:

* ``functions`` -- column expressions (IPv4 and CIDR arithmetic, port and
  TLS parsing) and window helpers that split hot keys.
* ``sources``   -- declared schemas and batch or stream readers.
* ``operators`` -- DataFrame-in, DataFrame-out audit operators.
* ``plans``     -- jobs that read a data set folder, run operators and write
  their intermediate tables.
* ``streaming`` -- the stream forms of the flow and request audits and the
  incremental loaders.
"""

__version__ = "0.1.0"
