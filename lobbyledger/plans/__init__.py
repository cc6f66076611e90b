"""End-to-end jobs that chain operators, write the outputs and report a run summary.

Each job writes named directories under its ``out_dir``. A rerun overwrites them, or resumes them
where the job documents that, and leaves all other paths untouched.
"""
