import pytest

from ledgerloom.models.propensity import PROPENSITY_BOOSTING
from ledgerloom.models.training import fit_with_early_stopping


@pytest.mark.parametrize(("best", "stepwise"), [(20, [150]), (400, [150, 300, 500])])
def test_late_stop_hint_fits_once_with_same_losses(best, stepwise):
    def run_search(ends_late: bool) -> tuple[list[int], list[int]]:
        tree_counts = []
        _, losses = fit_with_early_stopping(
            PROPENSITY_BOOSTING,
            lambda config: tree_counts.append(config.n_trees),
            lambda _: [abs(tree_index - best) for tree_index in range(tree_counts[-1])],
            ends_late,
        )
        return tree_counts, losses

    tree_counts, losses = run_search(ends_late=False)
    assert tree_counts == stepwise
    assert run_search(ends_late=True) == ([500], losses)


@pytest.mark.parametrize(
    ("likely_best", "best", "expected"),
    [(10, 15, [70]), (200, 380, [450]), (10, 60, [70, 140])],
)
def test_best_iteration_hint_sets_initial_tree_count_without_changing_losses(
    likely_best, best, expected
):
    tree_counts = []
    loss_curve = [abs(tree_index - best) for tree_index in range(500)]
    _, losses = fit_with_early_stopping(
        PROPENSITY_BOOSTING,
        lambda config: tree_counts.append(config.n_trees),
        lambda _: loss_curve[: tree_counts[-1]],
        likely_best=likely_best,
    )
    assert (tree_counts, losses) == (
        expected,
        loss_curve[: best + PROPENSITY_BOOSTING.patience + 1],
    )
