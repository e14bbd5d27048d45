"""Column expressions (native Spark, whole-stage code generated) used by the operators."""
