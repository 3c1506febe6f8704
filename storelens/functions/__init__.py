"""Column expressions shared by the reports (all JVM-side, codegen friendly)."""
