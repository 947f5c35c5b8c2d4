"""Row-level expression helpers. They take and return Spark SQL strings, so all evaluation happens in the JVM."""
