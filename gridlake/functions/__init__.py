"""Column builders: scalar expressions evaluated inside whole-stage codegen."""
