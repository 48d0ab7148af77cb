"""Column expressions for times, measures, names, geometry and JSON. All run in the JVM."""
