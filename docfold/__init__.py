"""docfold: keep nested, denormalized documents in step with relational tables.

The library finds rows created, updated or soft-deleted since a high-water
mark, folds one-to-many and many-to-many relationships into typed documents
(customers with their orders and order lines), and maintains a document
replica from them, in batch or with Structured Streaming.  Table changes,
constraint checks, content hashes and replica audits are ordinary DataFrame
operations as well.

Every operator is a ``DataFrame -> DataFrame`` function; nothing reads the
clock and nothing collects data rows to the driver.
"""

__version__ = "0.1.0"
