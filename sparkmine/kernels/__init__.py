"""Small NumPy routines that run inside tasks, each on one block of bounded size."""
