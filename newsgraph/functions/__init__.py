"""Column expressions shared by the jobs. None of them needs a Python worker or a shuffle."""
