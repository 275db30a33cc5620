"""An example sampler program that uses only the standard library.

It has the same command-line interface and output format as a compiled model. It fits the
``LinearGrowth`` model by Gibbs sampling from a random initial value, so its chains need warm-up and
are autocorrelated like those of a real sampler. With ``num_chains`` it runs that many chains, numbered from ``id``,
and appends the chain number to each output file name.
"""

import math
import operator
import random
import re
import sys
import time

PRIOR_PRECISION = 0.01


def parse_arguments(argv):
    """Parse ``name=value`` tokens into a dict. The two ``file`` arguments are keyed by the preceding token."""
    arguments = {}
    for previous_token, token in zip(argv, argv[1:]):
        name, _, value = token.partition("=")
        arguments[previous_token if name == "file" else name] = value
    return arguments


def parse_vector(text, name):
    """Parse the last complete vector or scalar assigned to ``name`` into a list."""
    vector, scalar = re.findall(
        rf"(?m)^{name}[ \t]*<-\s*+(?:c\(([^()]*)\)|([-+.\d].*))", text
    )[-1]
    return [
        int(element) if element.strip().isdigit() else float(element)
        for element in (vector or scalar).split(",")
    ]


def standard_normals(seed):
    """Yield an infinite stream of standard normal variates using the Box-Muller transform."""
    uniform = random.Random(seed).random
    while True:
        angle = uniform() * math.tau
        radius = math.sqrt(-2.0 * math.log(1.0 - uniform()))
        yield math.cos(angle) * radius
        yield math.sin(angle) * radius


def run_chain(product_sums, xx, xy, steps, seed, output):
    start_time = time.monotonic()
    normals = standard_normals(seed)
    products = [(n, x, y, n**-0.5) for n, x, y in product_sums]
    age_sums = [x for _, x, _ in product_sums]
    growth_sd = xx**-0.5
    growth, row_format = (
        next(normals),
        ",".join(["%.9g"] * (2 + len(product_sums))) + "\n",
    )
    print(
        "lp__",
        "brand_growth",
        *(f"upc_level.{i + 1}" for i in range(len(product_sums))),
        sep=",",
        file=output,
    )
    for step in steps:
        levels = [(y - growth * x) / n + next(normals) * sd for n, x, y, sd in products]
        residual_xy = xy - sum(map(operator.mul, levels, age_sums))
        growth = residual_xy / xx + next(normals) * growth_sd
        if step >= 0:
            log_density = growth * (residual_xy - growth * xx / 2)
            log_density += sum(
                [
                    level * (y - level * n / 2)
                    for level, (n, _, y) in zip(levels, product_sums)
                ]
            )
            output.write(row_format % (log_density, growth, *levels))
    print(f"# Elapsed Time: {time.monotonic() - start_time:.3f} seconds", file=output)


def main():
    arguments = parse_arguments(sys.argv)
    with open(arguments["data"], encoding="utf-8") as data_file:
        text = data_file.read()

    products, xx, xy = {}, PRIOR_PRECISION, 0.0
    for upc_id, age, dollars in zip(
        *(
            parse_vector(text, name)
            for name in ("upc_id", "time_since_start", "dollars")
        )
    ):
        x, y = float(age), math.log(float(dollars))
        n, sum_x, sum_y = products.get(upc_id, (PRIOR_PRECISION, 0.0, 0.0))
        products[upc_id] = (n + 1, sum_x + x, sum_y + y)
        xx, xy = xx + x * x, xy + x * y
    product_sums = list(products.values())

    first_chain = int(arguments["id"])
    n_chains = int(arguments.get("num_chains", 1))
    steps = range(-int(arguments["num_warmup"]), int(arguments["num_samples"]))
    for chain in range(first_chain, first_chain + n_chains):
        output_path = (
            arguments["output"]
            if n_chains == 1
            else f"{arguments['output'].removesuffix('.csv')}_{chain}.csv"
        )
        with open(output_path, "w", encoding="utf-8") as output:
            run_chain(
                product_sums,
                xx,
                xy,
                steps,
                int(arguments["seed"]) << 32 | chain,
                output,
            )


if __name__ == "__main__":
    main()
