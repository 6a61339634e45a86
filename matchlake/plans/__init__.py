"""Plans: the model wired together, stored-table builds and scheduled refreshes."""
