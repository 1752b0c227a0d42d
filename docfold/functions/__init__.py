"""Column expressions shared by the operators: time text, canonical JSON and
hashing, change predicates, sequence numbering and size-checked broadcasts."""
