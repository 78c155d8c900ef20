from halfstar.cli import main, get_public_functions
from halfstar.llm import jobs

if __name__ == "__main__":
    main(jobs=get_public_functions(jobs), program="halfstar.llm")
