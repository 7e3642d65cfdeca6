"""markbook: school gradebook analytics and maintenance on Apache Spark.

Every report answers for all students, classes and courses at once, and every change is applied
as a whole batch (or a stream of batches) of requests, using the DataFrame and Structured
Streaming APIs.
"""

__all__ = ["schema", "session"]
