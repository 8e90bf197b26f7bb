"""Column expressions applied across whole tables; all run inside whole-stage codegen."""
