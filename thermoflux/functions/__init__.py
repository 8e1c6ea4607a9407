"""Column expressions shared by the jobs: subjects, numbers and time parsing."""
